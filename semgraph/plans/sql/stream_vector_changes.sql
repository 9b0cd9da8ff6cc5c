WITH RECURSIVE
-- include vector_states
SELECT db_id, ref, vector_id, embedding, metadata FROM final_vectors
