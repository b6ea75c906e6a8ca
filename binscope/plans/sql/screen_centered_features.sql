-- include: _kept_features
SELECT feature, metric, mean, spread FROM centered_table
