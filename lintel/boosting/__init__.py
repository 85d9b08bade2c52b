"""Gradient-boosted regression trees, trained by aggregation over partitioned rows.

- `settings`: model hyperparameters.
- `bins`: exact quantile thresholds per feature, computed from each model's own training rows.
- `rows`: binned training rows and per-task histogram aggregation.
- `splits`: best-split search over histograms, and pruning.
- `sequential`: sequential boosting, with one aggregation per tree level.
- `waves`: a faster, opt-in approximation for very large ensembles.
- `training`: the entry point for both training strategies.
- `model`, `trees`: the fitted model, scoring and persistence.
- `explain`: per-prediction feature contributions and partial dependence.
- `validation`, `tuning`: tracked cross-validation trials and hyperparameter search.
- `exact`: small trees that evaluate every distinct value as a split threshold.

Array shapes are written as [tree, node]. A bin is a range of one feature's values, and a slot is
the index of a bin in a node's histogram.
"""
