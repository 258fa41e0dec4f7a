"""The NumPy that runs inside tasks. It travels with them, so it imports nothing of the rest."""
