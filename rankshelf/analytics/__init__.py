"""Reports over the typed tables. Every function takes and returns DataFrames."""
