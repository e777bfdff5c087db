SELECT * FROM response_members
