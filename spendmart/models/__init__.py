"""Machine learning jobs: prediction, segmentation, recommendation and anomaly scoring."""
