"""Generic table operators: filters, distinct rows, bag union, top-n, previews,
data checks and keyed-table upkeep.  All are DataFrame compositions."""
