SELECT * FROM @elements_from_messages
