WITH RECURSIVE
-- include similarities
SELECT * FROM similarities
