-- include: _kept_features
SELECT source_file, row_no, copy, label, fold FROM folds
