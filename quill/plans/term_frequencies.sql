SELECT term, doc, tf FROM frequencies
