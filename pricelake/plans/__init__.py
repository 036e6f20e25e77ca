"""Multi-step loads: master upsert, price load, merges and the daily load."""
