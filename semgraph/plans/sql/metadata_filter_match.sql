WITH RECURSIVE
-- include containment
SELECT * FROM passing
