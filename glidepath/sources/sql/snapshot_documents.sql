-- Poll responses with their body as a JSON object, or null if it is none, and the list of their vectors.
SELECT *,
    if(try(json_type(body)) = 'OBJECT', body, NULL)::JSON AS document,
    coalesce(json_extract(document, '$.states[*]'), []) AS vectors
FROM api_snapshots
