"""Analytics for tutors, course authors and management, built on the same data as the report."""
