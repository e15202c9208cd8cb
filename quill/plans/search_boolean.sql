SELECT path, doc, line_no, line_text FROM lines l
WHERE EXISTS (SELECT 1 FROM postings p WHERE p.path = l.path AND p.line_no = l.line_no AND term IN ('that', 'this'))
  AND NOT EXISTS (SELECT 1 FROM postings p WHERE p.path = l.path AND p.line_no = l.line_no AND term IN ('with', 'for'))
