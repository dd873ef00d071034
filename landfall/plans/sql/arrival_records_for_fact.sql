SELECT * EXCLUDE (count, visapost, occup, matflag, biryear, insnum) FROM arrival_records
