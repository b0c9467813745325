-- An expression: the value of the leaf that the feature vector x reaches in the current row of model_trees.
leaf_value[1 + list_reduce(
    [0 FOR level IN range(8)],
    lambda node, unused: CASE WHEN split_feature[node + 1] < 0 THEN node
                              WHEN x[split_feature[node + 1] + 1] < split_threshold[node + 1] THEN left_child[node + 1]
                              ELSE right_child[node + 1] END)]
