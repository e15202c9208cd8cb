SELECT term, list(struct_pack(doc := doc, hits := hits) ORDER BY doc) AS docs, count(*) AS df, CAST(sum(len(hits)) AS BIGINT) AS occurrences FROM std_index GROUP BY term
