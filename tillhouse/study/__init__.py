"""Statistical analysis of why regions and stores differ."""
