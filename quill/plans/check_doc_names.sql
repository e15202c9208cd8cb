SELECT doc, list_filter([CASE WHEN strpos(doc, ' ') > 0 THEN 'space' END, CASE WHEN strpos(doc, ',') > 0 THEN 'comma' END, CASE WHEN strpos(doc, ':') > 0 THEN 'colon' END, CASE WHEN strpos(doc, ')') > 0 THEN 'paren' END, CASE WHEN strpos(doc, chr(9)) > 0 THEN 'tab' END, CASE WHEN strpos(doc, chr(13)) > 0 OR strpos(doc, chr(10)) > 0 THEN 'line_break' END], lambda x: x IS NOT NULL) AS problems, list(path ORDER BY path) AS paths FROM corpus WHERE regexp_matches(doc, '[ ,:)\t\r\n]') GROUP BY doc
