-- Matches white space at either end of a text.
SELECT '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS edges
