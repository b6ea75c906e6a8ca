-- include: _kept_features
SELECT feature, n, mean, std, std = 0 AS constant FROM moments
