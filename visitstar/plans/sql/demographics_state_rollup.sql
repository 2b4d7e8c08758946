SELECT state_cd, state, cities, total_population, foreign_born, number_of_veterans FROM state_rollup
