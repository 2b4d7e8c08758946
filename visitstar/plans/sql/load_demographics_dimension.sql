SELECT id, city, state, state_cd, race, median_age, male_population, female_population, total_population, number_of_veterans, foreign_born, avg_household_size, "count" FROM demographics
