WITH RECURSIVE
-- include filtered_hits
SELECT request_id, rank, vector_id, score FROM hits
