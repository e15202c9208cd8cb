SELECT term, doc, hits FROM export_index WHERE fmt = 'tab'
