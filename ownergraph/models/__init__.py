"""Models trained on the tables to impute missing values and cluster similar parties."""
