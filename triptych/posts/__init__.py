"""Channel posts: cadence, channel and text features, and models that predict views."""
