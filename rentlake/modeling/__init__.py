"""Feature engineering, training and reporting for the random forest that predicts a listing's rent."""
