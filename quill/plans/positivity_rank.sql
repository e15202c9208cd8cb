SELECT doc, score FROM scores
