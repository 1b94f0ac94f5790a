"""Models trained on claims and grouper output.

A prediction job trains on earlier claims and scores later ones. It saves its model to `model`
and its accuracy on the later claims to `quality.parquet`, both in its output directory.
"""
