SELECT * FROM yesterday
