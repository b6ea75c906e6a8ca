-- include: _kept_features
SELECT feature, fold::INTEGER AS fold, metric, tp, fp, tn, fn, value FROM centered_fold_scores
