SELECT line_no, entry_id, term FROM lexicon
