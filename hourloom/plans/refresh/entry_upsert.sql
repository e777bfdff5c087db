SELECT * FROM upserted_entries
