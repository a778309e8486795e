"""RFM (recency, frequency, monetary value) scoring and segmentation of a shop's customers."""
