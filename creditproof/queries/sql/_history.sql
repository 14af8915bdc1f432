-- Each logged finding once, with its status tidied.
SELECT * REPLACE (
    if(upper(trim(rag_status, ' ')) IN ('RED', 'AMBER', 'GREEN'), upper(trim(rag_status, ' ')), 'UNKNOWN') AS rag_status
)
FROM (SELECT DISTINCT * FROM finding_history)
