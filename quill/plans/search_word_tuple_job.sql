SELECT line FROM index_tuple_lines WHERE substr(line, 2, strpos(line, ',') - 2) = 'that'
