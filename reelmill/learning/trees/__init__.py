"""Decision trees.

``regressors`` uses MLlib to fit a single regression tree or boosted ensemble. The other modules do what MLlib
can't: fit all folds and hyperparameters of a grid search in shared passes (``growth``, ``boosting``), find the best
split of unordered categories (``classifier``), and support a tree whose size scales with the data (``deep``).
"""
