"""Statistical models of margins, demand and customer behaviour."""
