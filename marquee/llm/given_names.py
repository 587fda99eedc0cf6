"""Given names by gender and script, and which of them are common words too."""

from __future__ import annotations

#: A name stands in one group only; those that women and men share have their own.
GIVEN_NAMES = {group: names.split() for group, names in {
    "female latin": """
        Abigail Ada Adela Adelaide Adele Adriana Agata Agatha Agnes Agnès Agnieszka Aicha Aisha Alejandra Aleksandra Alessandra Alessia Alexandra Alexandria Alice Alicia Alina Aline Alison Allison Alma Alyssa Amalia Amanda Amelia Amélie Amina Amy Ana Anastasia Andrée Angela Angelica Angelika Angelina Angélique Anita Anja Anke Ann Anna Annabelle Anne Anneliese Annette Annika Anouk Antje Antoinette Antonella Antonia Aoife Aparna Ariane Arianna Astrid Asuka Audrey Aurélie Aurora Ayesha Ayşe
        Barbara Beata Beate Beatrice Beatrix Beatriz Becky Belinda Berenice Bernadette Bertha Beth Bethany Betty Beverly Bianca Birgit Birgitta Blanca Bonnie Brenda Brianna Bridget Brigitte Britta Brittany
        Camila Camilla Candice Carina Carla Carlotta Carmen Carolin Carolina Caroline Carolyn Carrie Cassandra Catalina Caterina Catherine Cathy Cecilia Cécile Céline Chantal Charlene Charlotte Chelsea Cheryl Chiara Chloe Chloé Christa Christelle Christiane Christina Christine Cindy Claire Clara Clarissa Claudette Claudia Clémence Colette Concepción Connie Constance Consuelo Cora Corinna Corinne Cornelia Courtney Cristina Crystal Cynthia
        Dagmar Daniela Danielle Daphne Deborah Debra Deepa Deirdre Delphine Denise Diana Diane Dolores Dominika Donna Dora Doreen Doris Dorothea Dorothy Dörte Dunja
        Edith Eileen Elaine Eleanor Elena Eleonora Elfriede Elif Elisa Elisabeth Élise Eliza Elizabeth Elke Ella Ellen Élodie Eloise Elsa Elvira Emilia Émilie Emily Emma Emmanuelle Erica Erika Erin Esmeralda Esperanza Estelle Esther Eugenia Eugénie Eva Eve Evelyn Ewa
        Fabienne Faith Fatima Fatma Felicia Felicitas Fernanda Fiona Flora Florence Frances Francesca Francine Franziska Françoise Frida Frieda
        Gabriela Gabriele Gabriella Gabrielle Gemma Geneviève Georgia Georgina Geraldine Gerda Gertrud Gertrude Ghislaine Gina Giovanna Gisela Giulia Gladys Glenda Gloria Grace Greta Gretchen Guadalupe Gudrun Gwendolyn
        Hannah Hanna Hannelore Harriet Hatice Hazel Heather Heidi Heike Helen Helena Helene Helga Hélène Henrietta Henriette Hildegard Hilda Hillary Holly Hope
        Ida Ilaria Ilona Ilse Imelda Imogen Ines Inés Inga Inge Ingeborg Ingrid Irena Irene Irina Iris Irma Irmgard Isabel Isabella Isabelle Isolde Ivana Ivy Iwona
        Jacqueline Jana Jane Janet Janice Janina Jasmin Jasmine Jeanette Jeanne Jennifer Jenny Jessica Jill Joan Joanna Joanne Jocelyne Johanna Josefa Josefina Josefine Josephine Josiane Joy Joyce Juana Judith Judy Julia Juliana Julie Juliet Juliette June Justyna Jutta Justine
        Karen Karin Karina Karla Karolina Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathrin Kathy Katie Katja Katrin Kavita Kayla Keiko Kerstin Kimberly Kinga Kirsten Klara Kristen Kristin Kristina Krystyna
        Laetitia Lakshmi Lara Larissa Latoya Laura Lauren Laurence Laurie Lea Léa Leah Leila Lena Leonie Leonor Leticia Liesel Lilian Liliana Lillian Lily Linda Lindsay Lisa Liselotte Lola Lorena Lorraine Louise Lourdes Lucia Lucía Luciana Lucie Lucille Lucinda Lucy Ludmila Luisa Luise Luz Lydia Lynn
        Madeleine Madeline Magdalena Maggie Maja Małgorzata Manon Manuela Marcela Marcella Margaret Margarita Margarete Margaux Margot Marguerite Maria María Mariana Marianne Marie Mariko Marilyn Marina Marine Marion Marisol Marissa Marjorie Marlene Marta Martha Martina Martine Mary Marzena Mathilde Matilda Maud Maureen Maya Megan Mehwish Melanie Mélanie Melissa Mercedes Meredith Mia Michaela Michèle Michelle Mildred Milena Miranda Miriam Molly Mona Monica Mónica Monika Monique Montserrat Muriel Myriam
        Nadia Nadine Nancy Naomi Natalia Natalie Natasha Nathalie Nicole Nina Noelia Noémie Nora Norma Nuria
        Océane Odette Odile Olga Olive Olivia Olympia Ophelia Ottilie
        Pamela Paola Patricia Patrizia Paula Paulette Paulina Pauline Penelope Petra Philippa Phoebe Phyllis Pia Pilar Priscilla Priya Priyanka
        Rachel Ramona Raquel Rebecca Rebekka Regina Régine Renata Renate Rita Roberta Rocío Romina Rosa Rosalie Rosalind Rosario Rose Roselyne Rosemary Roswitha Roxana Ruby Ruth
        Sabina Sabine Sabrina Sakura Sally Samantha Sandra Sandrine Sara Sarah Saskia Savannah Selina Serena Shannon Sharon Sheila Shirley Sibylle Sigrid Silke Silvia Simone Sofia Sofía Solange Sonia Sonja Sophia Sophie Soledad Stefanie Stella Stephanie Stéphanie Sue Sunita Susan Susana Susanna Susanne Suzanne Svenja Svetlana Swantje Sybille Sylvia Sylvie
        Tamara Tania Tanja Tara Tatiana Teresa Teresita Tessa Thea Thérèse Theresa Therese Tiffany Tina Traudl Tracey Trudy
        Ulrike Ursula Uta Ute Valentina Valeria Valérie Valerie Vanessa Vera Verena Veronica Veronika Véronique Victoria Violet Violeta Viktoria Virginia Virginie Vivian Viviane
        Waltraud Wanda Wendy Wiebke Wilhelmina Xiaoling Ximena Yasmin Yasmine Yolanda Yoko Yvette Yvonne Zeynep Zoe Zoé Zofia Zsófia""",
    "male latin": """
        Aaron Abdul Abdullah Abraham Achim Adalbert Adam Adolfo Adrian Adrián Adrien Agustín Ahmad Ahmed Alain Alan Albert Alberto Albrecht Alejandro Aleksander Alessandro Alexander Alexandre Alfonso Alfred Alfredo Ali Alistair Allan Allen Alois Alphonse Álvaro Amadou Amit Anders Andreas André Andrés Andrew Andrzej Angelo Anil Anselm Anthony Antoine Anton Antonio António Archibald Armand Armando Armin Arnaud Arnold Arthur Arturo Arun August Augustin Aurélien Austin Axel
        Baptiste Barry Bart Bartholomew Bartosz Bastian Benedict Benedikt Benjamin Benjamín Benoît Bernard Bernardo Bernd Bernhard Bertrand Bill Björn Bob Bogdan Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Burkhard
        Caleb Calvin Carl Carlo Carlos Carsten Casimir Cédric César Chad Charles Charlie Chester Chris Christian Christof Christoph Christophe Christopher Clarence Claudio Claus Clayton Clément Clemens Cliff Clifford Clint Clinton Clive Colin Conrad Constantin Cornelius Craig Cristian Cristóbal Curtis Cyril
        Damien Damian Daniel Daniele Danny Dario Darren Dave David Davide Dean Declan Denis Dennis Derek Desmond Detlef Didier Diego Dieter Dietmar Dietrich Dirk Dmitri Domingo Dominik Don Donald Douglas Duncan Dustin Dwight Dylan
        Eberhard Eckhard Edgar Edmund Edmond Eduardo Édouard Edward Edwin Egon Ehsan Elias Elliot Emil Émile Emiliano Emilio Emmanuel Emmet Enrico Enrique Erhard Eric Éric Erich Erik Ernest Ernesto Ernst Erwin Esteban Étienne Eugen Eugene Eugène Evan Ezekiel
        Fabian Fabien Fabio Fabrice Federico Felipe Felix Félix Ferdinand Fernand Fernando Filip Filippo Florian Francesco Francis Francisco Franck Franco François Frank Franz Fred Frédéric Frederick Frederik Fredrik Friedhelm Friedrich Fritz
        Gabriel Gareth Gary Gaston Gavin Geoffrey Geoffroy Georg George Georges Gerald Gérald Gérard Gerard Gerardo Gerhard Gernot Gert Ghassan Gianluca Gilbert Gilberto Gilles Giovanni Giuseppe Glenn Gonzalo Gordon Graham Grant Greg Grégory Gregor Gregory Grzegorz Guido Guillaume Guillermo Günter Günther Gunnar Gustav Gustave Gustavo Guy
        Hamza Hannes Hans Harald Harold Harrison Harry Hartmut Harvey Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helmut Hendrik Henning Henri Henrik Henry Herbert Heribert Hermann Hernán Hervé Hiroshi Holger Horst Howard Hubert Hugh Hugo Humberto Husain Hussein Hüseyin
        Ian Ibrahim Ignacio Ignatius Igor Immanuel Ingo Isaac Isaiah Ismael Iván Ivan
        Jack Jackson Jacek Jacob Jacques Jaime Jakob Jakub James Jamal Jan Jared Jason Javier Jeff Jeffrey Jens Jeremiah Jeremy Jérémy Jérôme Jerome Jerry Jesús Jim Jimmy Joachim João Joaquín Jochen Joe Joel Joël Johan Johann Johannes John Johnny Jonas Jonathan Jorge Jörg José Josef Joseph Joshua Juan Juha Jules Julian Julián Julien Julio Jürgen Justin
        Kamil Karim Karl Karsten Kaspar Keith Kenji Kenneth Kevin Khalid Kiran Kilian Klaus Konrad Konstantin Krishna Kristian Krzysztof Kurt Kyle
        Lance Larry Lars Laurent Lawrence Lázaro Leandro Leo Leon Léon Leonard Leonardo Leonhard Leopold Leroy Leszek Lewis Liam Lionel Lloyd Loïc Lorenz Lorenzo Lothar Louis Luc Luca Lucas Lucien Ludovic Ludwig Luigi Luis Lukas Łukasz Luther
        Maciej Magnus Mahmoud Malcolm Manfred Manuel Marc Marcel Marcelo Marcin Marco Marcos Marcus Marek Mario Marius Mark Marko Markus Marshall Martin Martín Marvin Massimo Mateo Mateusz Mathieu Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Maxwell Mehmet Michael Michał Michel Miguel Mike Mikhail Milan Miles Milton Mirko Mitchell Mohamed Mohammad Mohammed Moritz Morris Moses Muhammad Murat Mustafa
        Nathan Nathaniel Neil Nelson Nicholas Nicolas Nicolás Nicola Niels Nigel Nikhil Nikolai Nikolaus Nils Noah Noël Norbert Norman
        Octavio Olaf Oleg Oliver Olivier Omar Orlando Oscar Óscar Oskar Osman Oswald Otto Owen
        Pablo Paolo Pascal Patrice Patricio Patrick Patrik Paul Paulo Pavel Pawel Paweł Pedro Percy Peter Phil Philip Philipp Philippe Phillip Pierre Pietro Piotr Quentin
        Rafael Rafał Raimund Rainer Rajesh Ralf Ralph Ramón Randall Randy Raoul Raphael Raphaël Raúl Ray Raymond Reginald Reiner Reinhard Reinhold Rémi René Ricardo Riccardo Richard Rick Rob Robert Roberto Rod Roderick Rodney Rodolfo Rodrigo Roger Roland Rolf Roman Romain Ron Ronald Rory Ross Roy Rüdiger Rudolf Rufus Rupert Russell Ryan
        Salvador Salvatore Samir Samuel Sándor Sandro Sanjay Santiago Scott Sean Sébastien Sebastian Sebastián Serge Sergei Sergio Seth Seymour Shaun Shawn Siegfried Sigmund Silvio Simon Sören Stanislas Stanisław Stanley Stefan Stefano Steffen Stéphane Stephen Steve Steven Stewart Stuart Sunil Suresh Sven
        Tadeusz Takashi Tarek Ted Terence Thaddeus Theo Theodor Theodore Théo Thibault Thierry Thilo Thomas Thorsten Till Tilman Tim Timo Timothy Tobias Todd Tom Tomás Tomasz Tommy Tony Torsten Travis Trevor Tristan Tyler
        Udo Ulf Ulrich Umberto Uwe Valentin Vicente Victor Víctor Viktor Vijay Vikram Vincent Vincenzo Vladimir Volker
        Waldemar Wallace Walter Warren Wayne Werner Wesley Wilbur Wilfried Wilhelm Will William Willi Winfried Winston Wojciech Wolf Wolfgang Wolfram Xavier Yann Yannick Yusuf Yves Zachary Zbigniew""",
    "either latin": """
        Alex Alexis Andrea Andy Angel Ángel Ashley Camille Casey Claude Dana Dominique Jamie Jean Jesse Jordan Kelly Kim Kerry Leslie Maxence Morgan Pat Quinn Robin Sam Sasha Sascha Sidney Stacy Sydney Taylor Terry Toni Tracy Xin Yuki""",
    "female cyrillic": """
        Алевтина Александра Алина Алиса Алла Альбина Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вероника Виктория Галина Дарина Дарья Евгения Екатерина Елена Елизавета Жанна Зинаида Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    "male cyrillic": """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Ярослав""",
}.items()}

#: Also common words, places or months: these are names only before another capitalised word.
COMMON_WORDS = frozenset("""
    Alexandria Alma Amalia Angel Ángel August Aurora Austin Bill Blanca Bob Carolina Chad Chelsea Christian Claire Clara Cliff Concepción Constance Consuelo Crystal Dean Dolores Don Ernst Esperanza
    Eve Faith Felix Flora Florence Frank Georgia Gloria Grace Grant Guadalupe Guy Hazel Heather Holly Hope Iris Ivy Jack Jackson Jean Jesús Jordan Joy June Lance Leon Lily Lola Lorraine
    Lourdes Luz Marine Mark Marshall Max Mercedes Miles Mona Montserrat Olive Olympia Orlando Pat Phil Pierre Pilar Ray Regina Robin Rob Rod Roman Rosa Rosario Rose Ross Ruby Santiago Savannah Sidney
    Soledad Sue Sydney Till Uta Victor Victoria Violet Virginia Will Wolf Xin Любовь Надежда Роман Лев""".split())
