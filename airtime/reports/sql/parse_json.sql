SELECT * FROM parsed_messages
