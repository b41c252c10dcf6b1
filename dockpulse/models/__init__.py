"""Station usage models. Feature engineering, training and scoring all run on the cluster."""
