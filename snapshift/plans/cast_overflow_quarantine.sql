-- Lines that pass the text checks but hold a value their type cannot.
SELECT line_id, overflow AS errors FROM ({typed_rows}) WHERE len(overflow) > 0
