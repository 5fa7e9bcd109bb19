"""Models trained on the runs and the observed grid."""
