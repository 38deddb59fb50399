"""Forecasting, segmentation and topic models.

The number of teams and accounts grows with the data, so their learned parameters are stored in
tables and joined in. MLlib fits only the fixed-size components.
"""
