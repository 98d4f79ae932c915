"""Trip segmentation (k-means) and fare prediction (random forest) on MLlib.

Features are kept as ``array<double>`` columns in results so they can be
stored and compared; they become MLlib vectors only at the fit boundary.
"""
