SELECT line FROM index_tab_lines WHERE strpos(line, chr(9)) > 0 AND split_part(line, chr(9), 1) = lower('THAT')
