-- The cells that are profiled.
SELECT * FROM source_cells
