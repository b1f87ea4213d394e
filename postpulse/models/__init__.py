"""Model-based reports on posts: classification, forecasting, segmentation, themes and scoring."""
