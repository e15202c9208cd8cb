SELECT term, doc, hits FROM std_index WHERE term = 'that'
