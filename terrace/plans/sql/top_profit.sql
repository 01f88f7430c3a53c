SELECT rank::INTEGER AS rank, id, title, year(release_date)::INTEGER AS year, format('{:,}', revenue) AS revenue, format('{:,}', budget) AS budget,
       format('{:,}', revenue - budget) AS profit
FROM (SELECT *, rank() OVER (ORDER BY revenue - budget DESC) AS rank FROM movies
      WHERE year(release_date) > 2000 AND revenue > 1000000 AND budget > 0)
WHERE rank <= 20
