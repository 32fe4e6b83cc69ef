SELECT * FROM clusters
