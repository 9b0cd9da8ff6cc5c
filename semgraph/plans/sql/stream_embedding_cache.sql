WITH
-- include replies
SELECT * FROM grown_cache
