-- Messages with their value as a JSON object, or null if it is none.
SELECT *, if(try(json_type(msg_value)) = 'OBJECT', msg_value, NULL)::JSON AS document
FROM state_messages
