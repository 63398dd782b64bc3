-- Every legacy change line as a typed change row, repeats kept.
{parsed_change_lines}
