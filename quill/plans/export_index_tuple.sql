SELECT term, '(' || term || ',' || string_agg(doc || ':' || hs, ' ' ORDER BY doc) || ')' AS line FROM (SELECT term, doc, string_agg(CAST(line_no AS VARCHAR) || '#' || CAST(pos AS VARCHAR) || ';', '' ORDER BY line_no, pos) AS hs FROM postings WHERE NOT regexp_matches(doc, '[ ,:)\t\r\n]') GROUP BY term, doc) GROUP BY term
