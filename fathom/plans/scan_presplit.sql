-- Every row of the already split feature table as split, features and label.
SELECT split, feature_id, features, grade AS label FROM backbone_features
