"""DataFrame-in, DataFrame-out operators of the segmentation job."""
