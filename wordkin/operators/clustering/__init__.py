"""K-means on dense vectors.

A points DataFrame has a unique ``point_id`` and a fixed-length ``vector`` of finite doubles.
"Nearest" always means minimum squared Euclidean distance, with ties broken by lowest cluster id.
"""
