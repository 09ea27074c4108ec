"""User feature store: behavioural features from one period, with labels from the next."""
