SELECT DISTINCT i94addr FROM arrival_records
