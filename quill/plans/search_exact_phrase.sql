SELECT a.path, a.doc, a.line_no, a.pos, l.line_text
FROM tokens a JOIN tokens b ON a.path = b.path AND a.line_no = b.line_no AND b.pos = a.pos + 1
JOIN lines l ON l.path = a.path AND l.line_no = a.line_no
WHERE a.token = 'of' AND b.token = 'the'
