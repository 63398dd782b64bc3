-- Good typed-feed lines that convert, as typed rows.
SELECT line_id, id, prod, prod1, prod2, prod3, prod4, active, "date", "timestamp" FROM ({typed_rows}) WHERE len(overflow) = 0
