SELECT * EXCLUDE (place) FROM profile
