SELECT * FROM careers
