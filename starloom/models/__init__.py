"""Machine learning models built on the star schema. Training and inference both run on the cluster."""
