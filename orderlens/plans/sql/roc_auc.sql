SELECT roc_auc FROM $model_roc_auc WHERE model_version = 3
