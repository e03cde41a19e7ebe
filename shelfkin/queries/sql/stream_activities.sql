SELECT * FROM @activities_from_messages
